SELECT * REPLACE (review_score::SMALLINT AS review_score)
FROM raw_reviews
