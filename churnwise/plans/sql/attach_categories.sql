-- attach_categories: expected result of the job of the same name, computed from the raw tables.
WITH valid_views AS (
    SELECT party_id,
           strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S') AS ts,
           strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S') + to_milliseconds(CAST(right(vst_dtm, 3) AS INTEGER)) AS ts_full,
           page_cd, sty_tms AS dwell, sesn_id AS session_id, login_yn,
           CASE new_vst_yn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS new_visit,
           tlcom_co_cd, bounce_yn,
           CAST(date_trunc('month', strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S')) AS DATE) AS month,
           CAST(strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S') AS DATE) AS dt
    FROM app_log
    WHERE party_id IS NOT NULL AND vst_dtm IS NOT NULL AND page_cd IS NOT NULL AND sty_tms IS NOT NULL
      AND sesn_id IS NOT NULL AND login_yn IS NOT NULL AND new_vst_yn IS NOT NULL AND tlcom_co_cd IS NOT NULL
      AND bounce_yn IS NOT NULL AND ymd IS NOT NULL
      AND left(vst_dtm, 4) <> '1970' AND sesn_id <> '#'
)
SELECT v.party_id, v.session_id, v.ts_full, v.page_cd, v.dwell, v.month, p.menu_nm_1 AS cat1, p.menu_nm_2 AS cat2
FROM valid_views v LEFT JOIN page_codes p ON p.page_cd = v.page_cd
