SELECT lookup_id, ds_placa, outcome, reason FROM ${typed_lookups}
