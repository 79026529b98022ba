"""DataFrame operators: cleaning, sampling, statistics, features, models, metrics and tuning."""
