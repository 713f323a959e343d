-- Keyed 70/30 draw from the MD5 of seed, sensor and date.
SELECT sensor, date, (('0x' || substr(md5(concat_ws('|', '42', sensor, CAST(date AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0) < 0.7 AS is_train FROM labelled_days
