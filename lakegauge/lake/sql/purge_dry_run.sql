-- include lake/sql/prefix_purge_job.sql
