-- uses: active, contact
SELECT slot_id, exposure.menu_id, count(stb_id) AS targeted, count(*) FILTER (accepts) AS reachable
FROM active LEFT JOIN exposure USING (exposure_id) LEFT JOIN contact USING (slot_id)
GROUP BY 1, 2
