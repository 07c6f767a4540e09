SELECT * FROM {{defect_manifest}}
UNION ALL BY NAME SELECT * FROM defect_log
