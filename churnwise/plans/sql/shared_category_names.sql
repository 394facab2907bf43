-- shared_category_names: expected result of the job of the same name, computed from the raw tables.
WITH clean AS (
    SELECT * FROM page_codes WHERE menu_nm_1 IS DISTINCT FROM '위젯' AND menu_nm_2 IS DISTINCT FROM '위젯'
)
SELECT menu_nm_1 AS name FROM clean WHERE menu_nm_1 IS NOT NULL
INTERSECT
SELECT menu_nm_2 FROM clean WHERE menu_nm_2 IS NOT NULL
