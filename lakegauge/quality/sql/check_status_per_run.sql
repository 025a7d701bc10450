SELECT subject_table, execution_id, check_name, check_level,
       if(bool_and(constraint_status = 'Success'), 'Success', check_level) AS check_status
FROM check_history GROUP BY subject_table, execution_id, check_name, check_level
