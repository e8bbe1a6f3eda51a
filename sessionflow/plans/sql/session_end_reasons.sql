WITH {{sessions}}
SELECT reason, count(*) AS sessions FROM sess GROUP BY reason
