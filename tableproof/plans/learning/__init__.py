"""Plans that train models on baseline data and on labels from data stewards."""
