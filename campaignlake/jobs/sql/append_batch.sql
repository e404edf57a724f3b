-- A history of raw login batches: every row, each batch once.
SELECT * FROM login_feed
