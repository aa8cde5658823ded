SELECT * EXCLUDE (page_id) FROM ${stream_flow_upsert}
