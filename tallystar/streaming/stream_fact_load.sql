SELECT * FROM loaded_fact
