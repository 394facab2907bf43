-- page_display_name: expected result of the job of the same name, computed from the raw tables.
SELECT page_cd, coalesce(page_nm, page_cd) AS display_name FROM page_codes
