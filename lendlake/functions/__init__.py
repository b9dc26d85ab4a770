"""Column expressions shared by the jobs: dates, ISBN-13, prices, text normalisation."""
