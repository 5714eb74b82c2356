-- One row per stored row and source column.
SELECT * FROM (SELECT row_number() OVER () AS row_id, id AS row_key, * FROM establishments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    id, nom_estab, raz_social, codigo_act, nombre_act, per_ocu, tipo_vial, nom_vial, tipo_v_e_1,
    nom_v_e_1, tipo_v_e_2, nom_v_e_2, tipo_v_e_3, nom_v_e_3, numero_ext, letra_ext, edificio,
    edificio_e, numero_int, letra_int, tipo_asent, nomb_asent, tipocencom, nom_cencom, num_local,
    cod_postal, cve_ent, entidad, cve_mun, municipio, cve_loc, localidad, ageb, manzana, telefono,
    correoelec, www, tipounieco, latitud, longitud, fecha_alta, clee
))
