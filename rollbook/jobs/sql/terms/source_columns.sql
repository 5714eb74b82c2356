-- The source columns, numbered in stored order.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
FROM (SELECT [
    'id', 'nom_estab', 'raz_social', 'codigo_act', 'nombre_act', 'per_ocu', 'tipo_vial', 'nom_vial',
    'tipo_v_e_1', 'nom_v_e_1', 'tipo_v_e_2', 'nom_v_e_2', 'tipo_v_e_3', 'nom_v_e_3', 'numero_ext',
    'letra_ext', 'edificio', 'edificio_e', 'numero_int', 'letra_int', 'tipo_asent', 'nomb_asent',
    'tipocencom', 'nom_cencom', 'num_local', 'cod_postal', 'cve_ent', 'entidad', 'cve_mun',
    'municipio', 'cve_loc', 'localidad', 'ageb', 'manzana', 'telefono', 'correoelec', 'www',
    'tipounieco', 'latitud', 'longitud', 'fecha_alta', 'clee'
] AS names)
