with l as (
  select manifest_path, unnest(string_split(content, chr(10))) as raw, generate_subscripts(string_split(content, chr(10)), 1) as line_no from manifests
), k as (select file_path as path from stats_files union select sheet_path from sample_sheets)
select manifest_path, line_no::int as line_no, trim(raw, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as path, trim(raw, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) in (select path from k) as found
from l where trim(raw, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) <> ''
