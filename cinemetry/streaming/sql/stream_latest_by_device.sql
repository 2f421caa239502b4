SELECT * FROM ${latest_by_device}
