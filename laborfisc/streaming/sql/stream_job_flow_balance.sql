SELECT * FROM ${job_flow_balance}
