-- clean_pages: expected result of the job of the same name, computed from the raw tables.
SELECT menu_nm_1, menu_nm_2, page_nm, page_cd FROM page_codes
WHERE menu_nm_1 IS DISTINCT FROM '위젯' AND menu_nm_2 IS DISTINCT FROM '위젯'
