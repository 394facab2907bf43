-- goal_achievement_rate: expected result of the job of the same name, computed from the raw tables.
SELECT party_id, dt,
       CASE WHEN cur_mbrsh_pd_goal_alct_cnt = 0 THEN 0.0
            ELSE cur_mbrsh_pd_goal_achv_cnt / cur_mbrsh_pd_goal_alct_cnt END AS goal_rate
FROM member_days WHERE cur_mbrsh_pd_goal_achv_cnt IS NOT NULL AND cur_mbrsh_pd_goal_alct_cnt IS NOT NULL
