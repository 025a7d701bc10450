-- The results of the constraints in the relation `chosen`, as one check at warning level.
SELECT (row_number() OVER (ORDER BY constraint_no))::INTEGER AS constraint_no, constraint_name, metric_value,
       if(passed, 'Success', 'Failure') AS constraint_status,
       if(bool_and(passed) OVER (), 'Success', 'Warning') AS check_status
FROM chosen
