SELECT DISTINCT * FROM requests
