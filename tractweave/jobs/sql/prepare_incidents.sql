SELECT categoria_delito, latitud, longitud FROM received_incidents
