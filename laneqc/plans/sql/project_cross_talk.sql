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
), sample_projects as (
  select distinct run_folder, Sample_ID, Sample_Project from sheet_rows where Sample_ID <> '' and Sample_Project <> ''
), hops as (select distinct * from index_hopping_counts
), owned as (
  select h.run_folder, h.Lane, h."index", h.index2, coalesce(p.Sample_Project, 'UNKNOWN') as project
  from hops h left join sample_projects p on p.run_folder = h.run_folder and p.Sample_ID = h.SampleID where h.SampleID is not null
), o7 as (select distinct run_folder, Lane, "index", project from owned
), o5 as (select distinct run_folder, Lane, index2, project from owned
)
select h.run_folder, h.Lane, coalesce(o7.project, 'UNKNOWN') as Project_i7, coalesce(o5.project, 'UNKNOWN') as Project_i5,
  count(distinct (h."index", h.index2)) as N_pairs, coalesce(sum(h.NumReads), 0)::bigint as Reads
from hops h
left join o7 on o7.run_folder = h.run_folder and o7.Lane = h.Lane and o7."index" = h."index"
left join o5 on o5.run_folder = h.run_folder and o5.Lane = h.Lane and o5.index2 = h.index2
where h.SampleID is null and (h.PctOfHoppedReads is null or h.PctOfHoppedReads > 0)
group by all
