with sheet_lines as (
  select sheet_path, run_folder, i as pos, trim(l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line
  from (select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l,
               generate_subscripts(string_split(content, chr(10)), 1) as i from sample_sheets)
), sheet_marked as (
  select *, max(case when starts_with(line, '[') then pos end) over (partition by sheet_path order by pos rows between unbounded preceding and current row) as sec
  from sheet_lines
), sheet_secs as (
  select m.*, s.line as sec_line from sheet_marked m left join sheet_marked s on s.sheet_path = m.sheet_path and s.pos = m.sec
), sheet_cand as (
  select *, row_number() over (partition by sheet_path, sec order by pos) as k_in_sec
  from sheet_secs
  where line <> '' and not starts_with(line, '[')
    and (starts_with(sec_line, '[Data]') or starts_with(sec_line, '[data]') or starts_with(sec_line, '[BCLConvert_Data]'))
), sheet_rows_raw as (
  select r.sheet_path, r.run_folder, row_number() over (partition by r.sheet_path order by r.pos)::int as row_no,
    string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from sheet_cand r join sheet_cand h on h.sheet_path = r.sheet_path and h.sec = r.sec and h.k_in_sec = 1
  where r.k_in_sec > 1
), sheet_rows as (
  select sheet_path, run_folder, row_no,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name",
  list_contains(h, 'Lane') as has_lane, list_contains(h, 'index2') as has_index2
  from sheet_rows_raw
), g as (
  select sheet_path, Lane, Sample_Project, Description, row_no, coalesce("index", '') as i1,
    case when has_index2 then coalesce(index2, '') end as i2,
    (case when has_index2 then length(coalesce("index", '')) + length(coalesce(index2, '')) else length(coalesce("index", '')) end)::int as index_length
  from sheet_rows where Sample_ID is not null and Sample_ID <> ''
), pairs as (
  select a.sheet_path, a.Lane, a.Sample_Project, a.index_length, a.Description,
    case when a.i1 = '' and b.i1 = '' then 0 else hamming(a.i1, b.i1) end as d1,
    case when a.i2 is null or b.i2 is null then null when a.i2 = '' and b.i2 = '' then 0 else hamming(a.i2, b.i2) end as d2
  from g a join g b on a.sheet_path = b.sheet_path and a.Lane is not distinct from b.Lane and a.Sample_Project is not distinct from b.Sample_Project
    and a.index_length = b.index_length and a.Description is not distinct from b.Description and a.row_no < b.row_no
), mh as (
  select k.sheet_path, k.Lane, k.Sample_Project, k.index_length, k.Description,
    least(10, coalesce(min(least(p.d1, coalesce(p.d2, 10))), 10))::int as min_hamming_distance
  from (select distinct sheet_path, Lane, Sample_Project, index_length, Description from g) k
  left join pairs p on p.sheet_path = k.sheet_path and p.Lane is not distinct from k.Lane and p.Sample_Project is not distinct from k.Sample_Project
    and p.index_length = k.index_length and p.Description is not distinct from k.Description
  group by all
)
select *, min_hamming_distance < 3 as Low_hamming from mh
