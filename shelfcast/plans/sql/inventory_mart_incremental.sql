-- A full rebuild of the planning mart over the loaded sales, with the touched series marked.
WITH retail_sales AS ${sales_load},
    touched AS (SELECT DISTINCT retailer_id, state FROM ${sales_records})
SELECT mart.*, touched.state IS NOT NULL AS refreshed
FROM ${inventory_mart} mart LEFT JOIN touched USING (retailer_id, state)
