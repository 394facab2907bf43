-- churn_by_reward_status: expected result of the job of the same name, computed from the raw tables.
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
),
snap_rows AS (
    SELECT * FROM member_days
    WHERE dt BETWEEN 20210301 AND 20210331 AND party_id IS NOT NULL AND mbr_scrb_dt IS NOT NULL
      AND mbr_scrb_dt <> 99991231 AND fee_yn IS NOT NULL AND fcip_yn IS NOT NULL AND ip_insr_cd IS NOT NULL
      AND lst_vst_dt IS NOT NULL
), snap_latest AS (
    SELECT * FROM snap_rows r
    WHERE dt = (SELECT max(dt) FROM snap_rows x WHERE x.party_id = r.party_id)
), snapshot AS (
    SELECT party_id,
           CAST(strptime(CAST(min(mbr_scrb_dt) AS VARCHAR), '%Y%m%d') AS DATE) AS signup,
           CASE WHEN bool_or(fee_yn = 'Y') THEN 'Y' ELSE min(fee_yn) END AS fee_yn,
           CASE WHEN bool_or(fcip_yn = 'Y') THEN 'Y' ELSE min(fcip_yn) END AS fcip_yn,
           CASE WHEN bool_or(ip_insr_cd = 'Y') THEN 'Y' ELSE min(ip_insr_cd) END AS ip_insr_cd,
           CAST(strptime(CAST(max(lst_vst_dt) AS VARCHAR), '%Y%m%d') AS DATE) AS last_visit
    FROM snap_latest GROUP BY party_id
), snapshot_flagged AS (
    SELECT *, CASE WHEN fcip_yn = 'Y' OR ip_insr_cd = 'Y' THEN 'Y' ELSE 'N' END AS insured FROM snapshot
),
active AS (
    SELECT DISTINCT party_id, month FROM valid_views
), labels_raw AS (
    SELECT a.party_id, a.month,
           CASE WHEN EXISTS (SELECT 1 FROM active b WHERE b.party_id = a.party_id
                             AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)) THEN 0 ELSE 1 END AS class
    FROM active a
    WHERE a.month BETWEEN DATE '2020-01-01' AND DATE '2021-02-01'
), churn_labels AS (
    SELECT l.party_id, l.month, l.class,
           CAST(s.signup + CASE WHEN s.signup < DATE '2020-11-04' THEN 168 ELSE 84 END * INTERVAL 1 DAY AS DATE) AS reward_expiry
    FROM labels_raw l JOIN snapshot_flagged s ON s.party_id = l.party_id AND s.insured = 'N'
), churn_labels_status AS (
    SELECT *, CASE WHEN month < date_trunc('month', reward_expiry) THEN 'Y'
                   WHEN month = date_trunc('month', reward_expiry) THEN 'Y->N' ELSE 'N' END AS reward_status
    FROM churn_labels
)
SELECT month, reward_status, CAST(count(*) AS BIGINT) AS members, CAST(sum(class) AS BIGINT) AS churned,
       sum(class) / count(*) AS churn_share
FROM churn_labels_status GROUP BY month, reward_status
