-- The feed's revenue and margin per category.
WITH lines AS ${feed_lines}
SELECT * FROM ${category_report}
