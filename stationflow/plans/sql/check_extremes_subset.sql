SELECT table_name, check_name, columns, severity, failures, status FROM checked WHERE check_name = 'subset_of_raw'
