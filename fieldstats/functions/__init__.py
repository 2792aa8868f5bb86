"""Column expressions shared by the jobs: flags, key hashes, estimates, dates."""
