-- The transaction columns in their usual order, with their types.
SELECT * FROM (VALUES
    (1, 'trans_date_trans_time', 'timestamp_ntz'), (2, 'cc_num', 'bigint'),
    (3, 'merchant', 'string'), (4, 'category', 'string'), (5, 'amt', 'double'),
    (6, 'first', 'string'), (7, 'last', 'string'), (8, 'gender', 'string'),
    (9, 'street', 'string'), (10, 'city', 'string'), (11, 'state', 'string'),
    (12, 'zip', 'bigint'), (13, 'home_lat', 'double'), (14, 'home_long', 'double'),
    (15, 'city_pop', 'bigint'), (16, 'job', 'string'), (17, 'dob', 'date'),
    (18, 'trans_num', 'string'), (19, 'unix_time', 'bigint'), (20, 'merch_lat', 'double'),
    (21, 'merch_long', 'double'), (22, 'is_fraud', 'bigint')
) AS types(place, name, data_type)
