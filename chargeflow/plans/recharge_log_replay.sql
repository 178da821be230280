SELECT file_name, line_no, 'recharge-log' AS topic, NULL::BLOB AS "key",
       encode(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END) AS value
FROM recharge_files
