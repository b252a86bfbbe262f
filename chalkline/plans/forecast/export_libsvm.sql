-- uses: export_training_set
SELECT split, label, n_features, feature_nos, feature_values
FROM export_training_set
