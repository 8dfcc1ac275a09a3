-- The mentions of the comment table.
WITH comments AS (FROM forum_comments) FROM ${labelled}
