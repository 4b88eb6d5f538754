SELECT * FROM txn_test
UNION ALL BY NAME SELECT * FROM txn_train
UNION ALL BY NAME SELECT * FROM txn_feed
