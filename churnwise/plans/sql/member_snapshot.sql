-- member_snapshot: expected result of the job of the same name, computed from the raw tables.
WITH snap_rows AS (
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
)
SELECT party_id, signup, fee_yn, fcip_yn, ip_insr_cd, last_visit, insured FROM snapshot_flagged
