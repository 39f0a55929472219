-- The clean lines of the export and the feed together, with where each came from.
SELECT *, 'export' AS origin FROM ${sales_clean}
UNION ALL
SELECT *, 'feed' FROM ${new_feed_lines}
