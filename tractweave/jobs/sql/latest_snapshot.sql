SELECT * FROM clean_businesses QUALIFY snapshot = max(snapshot) OVER ()
