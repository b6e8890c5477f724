-- Every message as its time and text value.
SELECT ts, value FROM citation_lines
