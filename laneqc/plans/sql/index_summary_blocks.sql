with l as (
  select summary_path, run_folder, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') as line,
    generate_subscripts(string_split(content, chr(10)), 1) as i from index_summary
), b as (
  select a.summary_path, a.run_folder, a.i, try_cast(trim(replace(split_part(a.line, ',', 1), 'Lane', ''), ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as int) as Lane,
    list_transform(string_split(h.line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10) || chr(12))) as hdr, string_split(v.line, ',') as val
  from l a join l h on h.summary_path = a.summary_path and h.i = a.i + 1 join l v on v.summary_path = a.summary_path and v.i = a.i + 2
  where starts_with(a.line, 'Lane') and not starts_with(h.line, 'Lane') and not starts_with(v.line, 'Lane')
)
select summary_path, run_folder, Lane,
  try_cast(trim(val[list_position(hdr, 'Total Reads')], ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as bigint) as Total_Reads,
  try_cast(trim(val[list_position(hdr, 'PF Reads')], ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as bigint) as PF_Reads
from b qualify row_number() over (partition by summary_path, Lane order by i desc) = 1
