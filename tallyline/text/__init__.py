"""Text corpus analyses based on word counts. The input is a table with one row per line of text."""
