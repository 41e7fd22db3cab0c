-- Customer snapshots without e-mail and load time, prefixed.
SELECT customer_id AS c_customer_id, first_name AS c_first_name, last_name AS c_last_name FROM customer_snapshots
