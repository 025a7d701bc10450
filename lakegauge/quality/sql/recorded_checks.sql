SELECT * FROM check_history
