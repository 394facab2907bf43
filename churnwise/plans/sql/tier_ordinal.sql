-- tier_ordinal: expected result of the job of the same name, computed from the raw tables.
SELECT party_id, dt,
       CASE cur_mbrsh_rwrd_st_cd WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                                 WHEN 'Platinum' THEN 4 WHEN '#' THEN 1 END AS tier
FROM member_days WHERE cur_mbrsh_rwrd_st_cd IS NOT NULL
