-- Approved and refused shares among the four known decision statuses, per non-null key.
SELECT SK_ID_CURR,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS IN ('Approved', 'Refused', 'Canceled', 'Unused offer') THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_TOTAL_CNT,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN NAME_CONTRACT_STATUS IN ('Approved', 'Refused', 'Canceled', 'Unused offer') THEN 1 ELSE 0 END), 0) AS PREV_APP_APPROVED_RATE,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN NAME_CONTRACT_STATUS IN ('Approved', 'Refused', 'Canceled', 'Unused offer') THEN 1 ELSE 0 END), 0) AS PREV_APP_REFUSED_RATE
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
