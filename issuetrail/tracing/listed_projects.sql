-- The projects that a list of two identifiers names.
SELECT * FROM projects WHERE identifier IN ('platform', 'storefront')
