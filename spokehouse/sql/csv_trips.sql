-- include: csv_fields
,
-- include: typed_lines
