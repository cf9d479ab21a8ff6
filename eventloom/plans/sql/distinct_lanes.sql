SELECT DISTINCT lane FROM counts ORDER BY lane
