-- include lake/sql/lake_retention_job.sql
