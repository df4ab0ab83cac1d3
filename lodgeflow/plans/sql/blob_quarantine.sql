SELECT blob_file, line_no, line FROM blob_checked
WHERE objs IS NULL OR len(list_filter(objs, lambda o: json_type(o) <> 'OBJECT')) > 0
