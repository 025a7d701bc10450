-- include prices/sql/raw_price_records.sql
