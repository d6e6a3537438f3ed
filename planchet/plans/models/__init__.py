"""Models that use coin measurements to help identify coins and impute missing values."""
