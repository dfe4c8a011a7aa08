SELECT * FROM erp_messages
