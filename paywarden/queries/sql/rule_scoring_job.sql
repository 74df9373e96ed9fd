SELECT * EXCLUDE (line_id) FROM graded_payments WHERE line_id IS NULL
