SELECT * FROM clean_tasks
