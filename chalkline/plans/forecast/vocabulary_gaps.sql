-- uses: log_categories
SELECT * FROM log_categories WHERE category NOT IN (SELECT feature_name FROM feature_vocab)
