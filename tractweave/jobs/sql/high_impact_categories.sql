SELECT unnest([
    'ROBO A TRANSEUNTE EN VÍA PÚBLICA CON Y SIN VIOLENCIA',
    'ROBO DE VEHÍCULO CON Y SIN VIOLENCIA',
    'ROBO A NEGOCIO CON VIOLENCIA',
    'VIOLACIÓN',
    'HOMICIDIO DOLOSO',
    'LESIONES DOLOSAS POR DISPARO DE ARMA DE FUEGO',
    'ROBO A CASA HABITACIÓN CON VIOLENCIA',
    'ROBO A CUENTAHABIENTE SALIENDO DEL CAJERO CON VIOLENCIA',
    'ROBO A REPARTIDOR CON Y SIN VIOLENCIA',
    'SECUESTRO',
    'FEMINICIDIO',
    'PLAGIO O SECUESTRO'
]) AS categoria_delito
