SELECT * FROM ($read_transactions_csv) WHERE _corrupt_record IS NOT NULL
