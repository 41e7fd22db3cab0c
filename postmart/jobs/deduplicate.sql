-- Last line of each transaction id within each CSV file.
SELECT * FROM csv_feed_lines
QUALIFY row_number() OVER (PARTITION BY file_name, transaction_id ORDER BY line_no DESC) = 1
