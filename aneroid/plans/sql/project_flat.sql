SELECT * FROM message_conditions
