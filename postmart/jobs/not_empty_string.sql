-- CSV lines whose e-mail is empty after trimming spaces.
SELECT file_name, line_no, customer_email FROM csv_feed_lines WHERE trim(customer_email, ' ') = ''
