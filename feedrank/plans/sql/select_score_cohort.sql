-- Factor rows of the users whose scores are precomputed (id at most 10000).
SELECT user_id, features FROM user_factors WHERE user_id <= 10000
