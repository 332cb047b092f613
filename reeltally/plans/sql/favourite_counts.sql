SELECT * FROM title_counts
