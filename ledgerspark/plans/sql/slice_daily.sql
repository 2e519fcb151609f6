SELECT * FROM sel_fact
