-- include warehouse/sql/check_results_load.sql
