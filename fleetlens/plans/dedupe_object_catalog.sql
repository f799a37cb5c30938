SELECT DISTINCT * FROM db_objects
