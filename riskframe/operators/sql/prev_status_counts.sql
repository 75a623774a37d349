-- Exact counts of the four known decision statuses and their total, per key with a non-null status.
SELECT SK_ID_CURR,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_APPROVED_CNT,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_REFUSED_CNT,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_CANCELED_CNT,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Unused offer' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_UNUSED_OFFER_CNT,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS IN ('Approved', 'Refused', 'Canceled', 'Unused offer') THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APP_TOTAL_CNT
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
HAVING count(NAME_CONTRACT_STATUS) > 0
