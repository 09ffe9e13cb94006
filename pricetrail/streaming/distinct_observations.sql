SELECT DISTINCT * FROM @staged_observations
